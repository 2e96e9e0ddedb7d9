"""Readers and writers: the payment tables, the topic, datasets and logs."""
