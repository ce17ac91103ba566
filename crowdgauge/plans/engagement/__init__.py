"""Audience, session and item analyses of the player log, beyond the standard reports."""
