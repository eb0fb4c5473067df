"""Column specifications, and the encoder that turns declared columns into model inputs."""
