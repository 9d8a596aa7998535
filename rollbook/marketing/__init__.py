"""Marketing channel exports, reach metrics, and how they relate to registrations."""
