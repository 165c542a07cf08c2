"""Tests for swathbook. All products, ids and malformed inputs are synthetic."""
