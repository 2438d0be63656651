"""Solar resource assessment for sites and stations: profiles, extremes and daily energy."""
