from offercast.queries.catalog import main

if __name__ == "__main__":
    main()
