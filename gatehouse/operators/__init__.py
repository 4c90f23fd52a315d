"""DataFrame -> DataFrame operators of the load, the reports and maintenance."""
