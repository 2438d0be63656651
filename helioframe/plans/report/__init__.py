"""The batch report, including the GHI and humidity studies and the scenario and layer comparisons."""
