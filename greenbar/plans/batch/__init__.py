"""The nightly batch, which runs the core jobs for one date."""
