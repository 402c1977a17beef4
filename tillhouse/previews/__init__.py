"""Previews that show the effect of each cleaning step on its intended source."""
