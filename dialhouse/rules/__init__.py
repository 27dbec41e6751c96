"""Business rules: subscriber lifetimes, usage prices, monthly fees and outage windows."""
