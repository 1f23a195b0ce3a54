"""DataFrame operators over position reports: filters, sessions, trailing
windows and the three detectors built from them."""
