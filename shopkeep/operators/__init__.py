"""Generic DataFrame operators used by the shop jobs."""
