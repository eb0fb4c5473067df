"""End-to-end jobs from configuration to stored output: preparing, building, training, tuning."""
