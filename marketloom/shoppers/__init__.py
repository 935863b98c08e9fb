"""Denormalized purchase data from a separate shop, with one row per purchase and no primary key."""
