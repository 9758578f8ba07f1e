"""Multi-step jobs over the model graph: builds, data tests, monitoring, incremental runs."""
