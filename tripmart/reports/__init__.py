"""Business reports on the star schema: booking volume, prices, rankings and key insights."""
