"""gatehouse: a Spark-native ETL and warehouse toolkit for building-sensor telemetry.

Gateways post JSON envelopes that carry a gateway header and a list of sensor
messages whose measurement fields are packed into delimited strings.  The
package turns landed envelopes into a small star-schema warehouse (sensors,
data types, plot labels, readings and four device-health status tables), and
provides the read, maintenance, export and access-audit jobs that run over it.

Every job is a composition of DataFrame operations so that Catalyst plans it
and Spark distributes it; batch and Structured Streaming share the same code.
"""
