"""Exception reporting for the monthly clean-up of resigned staff members' customer records."""
