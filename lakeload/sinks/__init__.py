"""File formats and the versioned tables that every job publishes to."""
