"""Reading, landing, CSV hand-off and publishing of tables."""
