"""Reports on revenue, accounts, subscribers, usage and the network."""
