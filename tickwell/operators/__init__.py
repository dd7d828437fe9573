"""DataFrame operators: current ticks, series windows, signals, merges, reports."""
