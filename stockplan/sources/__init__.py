"""Readers, loaders and writers for sales history, exports, actuals and settings."""
