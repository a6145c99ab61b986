"""Readers and writers: input tables, the meal-log CSV, the photo store and the item store."""
