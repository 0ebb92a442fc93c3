"""Sentiment models: pretrained models used only for inference, and linear SVMs trained by this package."""
