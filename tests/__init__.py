"""Test suite for tierline."""
