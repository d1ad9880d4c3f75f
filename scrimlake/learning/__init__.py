"""Rating, prediction and recommendation models trained on match history."""
