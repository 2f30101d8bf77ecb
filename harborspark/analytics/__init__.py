"""Analytics over historical readings and anomalies, for planning, audits and maintenance."""
