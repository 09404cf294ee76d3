"""Fixed schemas and typed loading of the state tables and request logs."""
