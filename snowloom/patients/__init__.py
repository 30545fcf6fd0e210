"""Patient care history and identity resolution for duplicate registrations."""
