"""Platform revenue analysis: sources, change attribution and revenue net of costs."""
