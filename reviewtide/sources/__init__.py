"""Readers and writers for landed responses, the store and published results."""
