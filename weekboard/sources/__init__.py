"""Readers that load tables, exports and directories into typed DataFrames."""
