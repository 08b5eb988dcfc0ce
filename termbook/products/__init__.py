"""Product analytics: customer holdings, pricing and product affinity."""
