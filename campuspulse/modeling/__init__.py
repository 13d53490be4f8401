"""Boosted-tree forecasters for building energy and canteen/library occupancy."""
