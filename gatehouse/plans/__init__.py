"""End-to-end jobs: the warehouse layout, the envelope load and the named queries."""
