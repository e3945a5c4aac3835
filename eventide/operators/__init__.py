"""DataFrame -> DataFrame operators over event logs."""
