"""The star schema over the player log, its content dimension and the four standard reports."""
