"""The dimensional warehouse: seven dimensions, four fact tables, and the jobs that load them."""
