"""The Data Vault: hubs, links and satellites, their load jobs, and the outputs derived from them."""
