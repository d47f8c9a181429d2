"""Named entity recognition and sentiment analysis, using built-in rules or a pretrained model."""
