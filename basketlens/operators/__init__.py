"""DataFrame -> DataFrame operators over the shop tables."""
