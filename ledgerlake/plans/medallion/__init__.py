"""The Bronze, Silver and Gold layers of the payments lake, and the daily load that maintains them."""
