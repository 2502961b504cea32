"""Ride-message streams: publish, decode, validate, branch and count."""
