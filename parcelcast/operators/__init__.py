"""DataFrame-to-DataFrame operators; each one is lazy and adds to the plan."""
