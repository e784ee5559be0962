"""Tests for the spillwatt library."""
