"""The account risk model: data splitting, training, scoring, evaluation and explainability."""
