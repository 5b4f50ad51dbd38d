"""Generic DataFrame operators. They take and return DataFrames and know nothing about inventory."""
