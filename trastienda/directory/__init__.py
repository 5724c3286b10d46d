"""Directory users and their role memberships."""
