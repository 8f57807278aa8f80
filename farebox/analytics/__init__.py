"""Reports on demand, fares and the zone network, computed from clean trips."""
