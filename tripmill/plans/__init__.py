"""The batch jobs that turn landed files into published tables."""
