SELECT station_id, timestamp, ghi, dni, dhi, temperature, relative_humidity, humidity_band
FROM {{daylight_readings}}
