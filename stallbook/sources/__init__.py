"""Readers and writers for landed inputs, the data lake and warehouse tables."""
