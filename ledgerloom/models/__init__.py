"""Models on gold data. Feature engineering, training and scoring all run on the Spark cluster."""
