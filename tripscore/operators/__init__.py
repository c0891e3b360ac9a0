"""DataFrame -> DataFrame operators of the trip scoring flow."""
