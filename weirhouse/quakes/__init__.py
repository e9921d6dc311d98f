"""The earthquake feed: one GeoJSON document per network and day, from an unreliable API."""
