"""User behaviour analytics: activity, sessions, purchase funnels and the derived gold tables."""
