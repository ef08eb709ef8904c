"""Early stopping over the loss logs of boosted models."""
