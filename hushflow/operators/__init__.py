"""DataFrame operators: changelog reduction, moderation, the order feed."""
