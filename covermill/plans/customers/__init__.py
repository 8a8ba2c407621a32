"""Customer and state data: mixed file routing, customer table maintenance and audits."""
