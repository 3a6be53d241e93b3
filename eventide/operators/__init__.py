"""Engine room: skew-safe ordered scans and the running, window, lateness, alert, join, pattern and report operators built on them."""
