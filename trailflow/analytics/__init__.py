"""Race analytics: results, splits, congestion and participation."""
