"""Machine learning models trained on listings, moderator input and editing activity."""
