"""Analytics jobs for viewers, titles, searches and recommendations."""
