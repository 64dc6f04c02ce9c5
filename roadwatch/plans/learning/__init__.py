"""Models trained with MLlib. Predictive models train on earlier traffic and score later traffic."""
