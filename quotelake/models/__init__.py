"""Statistical estimates and machine learning models over the quote history."""
