"""Data-quality jobs: profiles and audits of the source, the status log and the warehouse."""
