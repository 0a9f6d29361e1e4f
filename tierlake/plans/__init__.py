"""E-commerce pipelines that process raw orders and customers through bronze, silver and gold."""
