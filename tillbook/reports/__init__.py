"""The three standard reports: daily sales, device activity and their summary."""
