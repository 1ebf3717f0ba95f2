"""DataFrame-to-DataFrame transformations. Input paths and output writes are left to the caller."""
